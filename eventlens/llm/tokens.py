"""Fast encoding of whole texts with a tokenizer file of the `tokenizers` library."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"
END = 0  # id that ends a document
REMEMBERED = 1_000_000  # pieces whose ids a worker keeps; it starts anew beyond that

# Byte-level BPE cuts a text at the same places as these pieces do, whatever stands
# around them: a run of Latin letters with the space before it, or white space and all
# that follows up to the next white space. So the ids of a text are those of its pieces.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_PIECE = re.compile(rf"\n(?=[{_LATIN}])| ?[{_LATIN}]++(?![^\W\d_])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Encodes texts to ids, remembering the pieces it has met."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers, without an end id."""
        pieces = [_PIECE.findall(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*pieces).difference(self.known))
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[piece] = np.array(found.ids, "<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this worker process."""
    return Encoder(path)

"""DataFrame -> DataFrame operators: parsing, audit rules, cleaning, identity,
reconciliation, monitors and usage metering."""

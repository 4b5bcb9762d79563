"""DataFrame -> DataFrame operators: cleaning, validation, ledger, report, export."""

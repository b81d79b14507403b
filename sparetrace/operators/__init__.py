"""DataFrame-to-DataFrame jobs over the ledger, repairs, failures and journeys."""

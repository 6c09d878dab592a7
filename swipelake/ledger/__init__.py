"""Job ledger for tracking deliveries, their processing status and job health."""

"""DataFrame operators over the warehouse: filters, joins, reports, ingestion, quotas and the model."""

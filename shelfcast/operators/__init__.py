"""Table-to-table operators: cleaning, enrichment, features, forecasting, promotions, pricing, reports."""

"""General DataFrame-to-DataFrame operators used by the warehouse build,
the award dataset and the reports."""

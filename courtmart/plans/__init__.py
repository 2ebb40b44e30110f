"""The three-layer ETL pipeline (staging, transform, warehouse), with its audits and exports."""

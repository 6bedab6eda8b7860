"""Data quality gates for loads, and audits of deliveries and warehouse tables."""

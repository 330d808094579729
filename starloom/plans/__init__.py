"""Jobs of the warehouse: validation, staging, the star, the refresh, reports and audits."""

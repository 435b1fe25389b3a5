"""Jobs of the warehouse: marts, reports, controls, loaders and runs."""

"""Writers for exports, published extracts, reports and tables that persist across runs."""

"""KPI tables, reports, control tower, lifecycle, quality and model operators."""

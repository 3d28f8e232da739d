"""Market analytics: summary tables, chart data and the dashboard extract."""

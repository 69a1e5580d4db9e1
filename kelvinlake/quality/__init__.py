"""Data quality audits for records lost, rejected or delayed upstream of the dashboard."""

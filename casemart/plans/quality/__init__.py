"""Data quality: expectations, audits of the KPI inputs and schema drift reports."""

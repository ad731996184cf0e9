"""Audits of the alert rule: missed alerts, inflated alerts and their causes."""

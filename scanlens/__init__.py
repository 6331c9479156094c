"""scanlens: PySpark analytics for the security-scan log of AI agents.

Each row of the log records that one tool output of an agent request was
scanned for prompt injection.  The package turns that log into usage and cost
rollups, risk scores, anomalies, threat counts, incidents, compliance figures
and standing alerts, as DataFrame operators for batch and streaming use.
"""

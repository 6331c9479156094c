"""Composed plans (dashboard refresh, compliance report, SQL views) and the
scheduled report functions in ``jobs``."""

"""The analyses, each a function from a DataFrame of scans (one row per scan,
as ``sources.scan_log.load_scans`` or ``read_canonical`` give) to a DataFrame."""

"""Reading and writing: the nested log, the flat JSON feed, the record stores
and CSV export."""

"""Jobs that persist data: loading, cleaning, corrections, exports and the full refresh."""

"""Readers, decoders and sinks: stored tables, the JSON feed, CSV landings, exports."""

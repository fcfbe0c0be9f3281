"""The star schema built on the core tables, and the named metrics that can be queried by its dimensions."""

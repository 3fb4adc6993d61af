"""Structured Streaming versions of the raw layer, the reports and the fetch
outcomes, fed by landing-log and attempt files arriving in a folder."""

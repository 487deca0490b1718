"""Reading logs and changelogs, decoding payloads, writing logs."""

"""Tweet pipelines: parse exported lines and derive activity, mentions, sentiment and topics."""

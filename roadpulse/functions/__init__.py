"""Column expressions: geography, time, text keys, plates and binary framing."""

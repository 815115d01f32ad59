"""Column expressions: AQI rounding and labels, fixed-decimal text, time, JSON checks."""

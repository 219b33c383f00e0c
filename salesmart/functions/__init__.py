"""Column expressions: typing of export text, labels, calendar and amounts."""

"""Column functions shared by the operators: time parts, wire format, text."""

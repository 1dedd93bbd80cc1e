"""Domain-independent DataFrame operators. All stay balanced under heavy key skew."""

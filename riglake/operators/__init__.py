"""Generic DataFrame operators that are independent of capture sessions and stay parallel under key skew."""

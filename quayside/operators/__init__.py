"""Generic DataFrame operators, independent of the rate, price and trade domains."""

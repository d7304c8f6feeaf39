"""Jobs composed from the operators: silver cleaning, gold indicators, analysis queries."""

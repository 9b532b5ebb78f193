"""Query plan helpers that bound task size: materialisation, size-checked broadcasts, skew handling."""

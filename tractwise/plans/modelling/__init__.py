"""Statistical models of denials, home values and the components of the score."""

"""Multi-grain aggregates, sketches and samples of the staged applications."""

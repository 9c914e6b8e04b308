"""DataFrame steps that compose with ``DataFrame.transform``."""

"""DataFrame -> DataFrame operators that compose with ``df.transform``."""

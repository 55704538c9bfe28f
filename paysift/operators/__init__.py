"""DataFrame-to-DataFrame building blocks; compose them with ``df.transform``."""

"""DataFrame-to-DataFrame operators of the absence report."""

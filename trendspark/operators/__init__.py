"""DataFrame-to-DataFrame transformations. They do not read sources or write to sinks."""

"""DataFrame-to-DataFrame operators of the catalogue pipeline and its reports."""

"""DataFrame-to-DataFrame operators of the load model and the behaviour analytics."""

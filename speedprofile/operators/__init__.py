"""DataFrame -> DataFrame operators of the detection and correction job."""

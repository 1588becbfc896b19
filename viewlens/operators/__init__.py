"""DataFrame -> DataFrame operators: timeline, metrics, flow, reports, quality, programs."""

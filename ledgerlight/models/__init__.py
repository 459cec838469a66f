"""Customer behavior models, each trained in a few full-table scans."""

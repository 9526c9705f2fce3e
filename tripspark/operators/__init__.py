"""DataFrame-to-DataFrame operators: cleaning, statistics, geometry, segmentation, graphs, rasters."""

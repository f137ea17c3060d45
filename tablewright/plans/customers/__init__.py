"""Jobs for the mall customers dataset: preparation, statistical tests, charts and segmentation."""

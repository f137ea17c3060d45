"""Jobs for the parcel and sales data: building, cleaning and modelling the analysis extract."""

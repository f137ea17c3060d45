"""Jobs for sales transactions and their third-party price estimates."""

"""Analytics for the tracker and gripper time series."""

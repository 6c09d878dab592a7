"""The ten standard reports and the bundles in which they are published."""

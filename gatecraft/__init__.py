"""gatecraft: Spark DataFrame jobs for flow-cytometry measurement tables.

Composable operators gate readings by scatter range, credit researchers with
the valid readings of their samples, cluster marker intensities with k-means,
trim each cluster's outliers and cluster again, and reduce the results to
small tables for plotting.
"""

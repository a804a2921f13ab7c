"""firesight: wildfire asset-risk analytics on Spark.

Labels building footprints with the essential services they house, cleans
satellite, sensor and what-if fire reports, projects every fire downwind,
joins the resulting cones to the buildings in batch or as a stream, and
keeps and reports on the resulting alerts.  Everything is DataFrame and
Structured Streaming code; geometry and hexagonal cells are plain columns.
"""

__version__ = "0.1.0"

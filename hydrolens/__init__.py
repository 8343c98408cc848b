"""hydrolens: drought and surface-water indicators for many areas of interest at once.

The library turns an AOI catalogue (polygons), a daily gridded rainfall cube, a seasonal
ensemble forecast cube, a satellite scene catalogue and per-pixel reflectance or radar values
into monthly rainfall indices, vegetation, soil-moisture and water-extent time series, all as
Spark DataFrame plans that run over every AOI in one job.

Layout:
    sources    reading, cleaning and landing the raw tables; event and catalogue sinks
    functions  column expressions (geometry, indices, JSON formatting)
    operators  DataFrame-to-DataFrame building blocks
    plans      end-to-end flows and baseline jobs built from the operators
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

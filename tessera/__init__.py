"""tessera: terrain elevation tiles analysed as Spark DataFrames.

Tiles of RGB-encoded elevation are decoded to cells, joined into seamless
zoom mosaics, pooled, differentiated, classified and rendered, all as lazy
DataFrame plans that never bring a raster to the driver.
"""

__version__ = "0.1.0"

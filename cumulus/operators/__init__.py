"""DataFrame -> DataFrame building blocks.  Every operator is lazy, takes column
names as parameters and never brings rows to the driver."""

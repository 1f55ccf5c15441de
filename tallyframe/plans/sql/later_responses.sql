SELECT {{nan_as_null}} FROM later_extract

"""General-purpose DataFrame operators that Spark lacks, designed to avoid task skew from hot keys."""

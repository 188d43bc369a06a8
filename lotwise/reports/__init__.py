"""Reports built on a `Star`. Each returns a lazy DataFrame in display order. Reports without a `year` cover all years."""

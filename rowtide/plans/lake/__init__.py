"""Jobs that read, audit and reorganise the lake."""

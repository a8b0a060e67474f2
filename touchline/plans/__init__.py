"""Football analyses implemented as DataFrame transformations."""

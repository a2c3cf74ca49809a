"""Jobs: each reads the platform's tables under a root folder and composes operators into one lazy plan."""

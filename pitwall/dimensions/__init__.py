"""Race and driver dimensions, and the lap reports built on them."""

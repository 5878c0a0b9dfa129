"""Building blocks for scalable query plans: checkpointing, skew joins and global ordering."""

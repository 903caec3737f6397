"""Token ownership transfers between sellers and buyers, and the analytics derived from them."""

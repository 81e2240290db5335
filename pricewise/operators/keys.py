"""Key column lists shared by the operators."""

# A tenant: one seller in one marketplace.
TENANT = ["user_id", "marketplace"]
# A SKU of a tenant.
SKU = ["user_id", "marketplace", "sku"]
# A SKU as seen through one seller connection and marketplace id.
SKU5 = ["user_id", "seller_connection_id", "marketplace", "marketplace_id", "sku"]
# A tenant's connection and marketplace id.
CONNECTION = ["user_id", "seller_connection_id", "marketplace", "marketplace_id"]
